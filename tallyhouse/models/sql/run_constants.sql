-- The run's clock, and the pattern of Unicode white space around a text.
SELECT TIMESTAMPTZ '2025-07-01 00:00:00+00' AS run_time,
       timezone('UTC', run_time)::DATE AS today,
       '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$' AS padding
