"""Structured Streaming forms of the jobs: word windows, name state, the message feed,
the running register report, and the sinks and run helpers they share."""
