"""The warehouse's model catalog and the jobs that build and deploy it."""
