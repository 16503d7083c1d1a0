"""End-to-end jobs and queries over a folder of tables.

Every public function here takes a SparkSession and the folder holding the
tables (``messages``, ``state_vectors``, ``airports``, ``flight_data``) and
returns a DataFrame; writer functions take their output locations too.
"""
