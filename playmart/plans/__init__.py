"""The batch models: staging, marts, features and analytics.

Every function here maps DataFrames to a DataFrame and stays lazy; the jobs in
`playmart.plans.jobs` read the sources, call these and write the results.
"""
