"""Jobs: each function takes a session and a data folder and returns a DataFrame.

Jobs only declare plans; they run when the caller writes or collects them.
Jobs whose purpose is a table also have a ``write_*`` companion.
"""
