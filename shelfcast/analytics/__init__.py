"""DataFrame functions for business views and queries, data profiling and forecast evaluation."""
