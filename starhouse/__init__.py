"""starhouse: a star-schema order warehouse built on Spark DataFrames.

Flat supply-chain order lines come in as a monthly history export and as weekly
raw CSV deliveries. starhouse stages them, builds calendar, geography and
shipping lookup dimensions, keeps type 2 history for customers and products,
binds every order line to the versions valid on its order date, checks keys and
history, and publishes delivery, product and monthly revenue marts.

Every step is a function from DataFrames to a DataFrame, so Catalyst plans the
whole job and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
