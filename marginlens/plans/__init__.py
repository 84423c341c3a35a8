"""Job entry points, end-to-end studies and incremental refreshes."""
