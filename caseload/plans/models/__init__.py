"""Statistical estimates and predictive models.

Every model is fitted on case counts per distinct feature combination, which Spark aggregates in one
pass. When the notification form bounds the cardinality (ten flags give at most 1,024 combinations),
the counts are collected to the driver and fitted with NumPy. Otherwise they stay distributed.
"""
