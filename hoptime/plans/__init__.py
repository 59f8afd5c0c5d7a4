"""Jobs: each reads stored tables from a folder, wires operators, and returns
(or writes) the result. Every function takes the session and the folder that
holds the tables as ``<name>.parquet``."""
