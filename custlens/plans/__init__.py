"""Analysis pipelines composed from the operators, starting from raw input.

Functions named ``run_*`` are end-to-end jobs: they write tables and reports under an output
directory and return their main table. The other functions compute a table without writing output.
"""
