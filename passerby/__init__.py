"""Out-of-home audience measurement on Spark.

Cleans the footfall, demographic and brand affinity feeds of a screen
network, builds the site dimension, and answers audience questions: people
passing each screen, people who could see it, who they were, and whether the
delivered data can be trusted.  Queries live in ``passerby.plans``; each takes
a session and a folder of raw Parquet tables and returns a DataFrame.
"""
