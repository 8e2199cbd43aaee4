"""DataFrame operators over the operating tables.

Each operator takes a ``Tables`` bundle (or DataFrames) and returns a lazy
DataFrame; only sinks, guards and model fits run Spark actions.
"""
