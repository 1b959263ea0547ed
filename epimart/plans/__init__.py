"""Pipeline entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

Common options:

``warehouse_dir``
    Where tables are persisted between runs. Defaults to a new warehouse in the session's shared
    directory.
``landing_dir``
    Landing zone for raw files. Defaults to a directory inside the warehouse.
``release_copies``
    Archives embedded in a table are written to files for extraction. If set, delete this run's
    copies afterwards. Source files are never modified.
``strict``
    Raise ``JobFailed`` if the run fails. Otherwise the failure is logged and recorded in the
    warehouse, and the valid rows are returned. Stored tables are protected in both modes.
"""
