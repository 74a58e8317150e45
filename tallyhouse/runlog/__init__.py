"""The run log: step-level results and costs for every warehouse build.

Each build ends with a logging call containing its run context and the JSON contents of its result
file. The jobs in this package process any number of these calls as a single table.
"""
