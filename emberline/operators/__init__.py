"""DataFrame transformations.

Row-wise operators accept both batch and streaming DataFrames. Order-dependent operators take a ``state`` argument:
omit it for batch input, or pass the micro-batch state to resume a stream exactly where it left off. Unless noted
otherwise, operators expect rows validated by :func:`emberline.operators.parsing.filter_valid_readings`.
"""
