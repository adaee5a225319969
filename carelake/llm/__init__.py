"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and sharding.

Operators select their input by column name (`doc_id`, `text`, ...) and ignore or pass through all other columns.
Invalid UTF-8 bytes are treated as symbols and preserved in rows that are passed through.
"""

from pyspark import cloudpickle

import carelake

# Serialise the package's code with each task, so it only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(carelake)
