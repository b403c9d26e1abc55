"""Ready-made queries: each takes a session and a folder of input tables, and returns its result.

They need no existing warehouse. One that only reads derives what it needs from the feeds in a single plan. One that
stands for a job runs that job on an empty warehouse in the cluster's scratch folder and returns what was stored.
"""
