"""Job inputs and outputs: CSV files, user lists, stored tables, scores and metrics."""
