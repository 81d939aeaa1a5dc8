"""DataFrame-level spatial operations, implemented as grid-based joins on geometry segments."""
