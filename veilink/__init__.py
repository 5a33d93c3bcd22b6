"""Privacy-preserving record linkage on Spark.

Two data owners encode their person registers (phonetic code, then SHA-256),
mix in seeded decoy rows and hand the encoded tables to a third party, which
joins them on the digests.  Each owner then resolves the linked pairs against
its own records.  Around these three jobs the package offers profiling,
linkage-quality, sizing and streaming jobs over the same tables.

Every job is a DataFrame program built from Spark's built-in functions, so
Catalyst plans it and it runs unchanged from a laptop to a large cluster.
The encoding is pseudonymisation: unsalted digests of a small code space can
be reversed by a dictionary (see ``plans.exposure``), so it is not anonymity.
"""

ID_COLUMN = "NCID"
ATTRIBUTES = (
    "last_name",
    "first_name",
    "midl_name",
    "street_name",
    "res_city_desc",
    "birth_age",
)
# Identifier given to every decoy row.
DECOY_ID = "Fake Index"
# Row-number column that some encoded uploads carry; never an ID or a key.
ROW_NUMBER_COLUMN = "_c0"
