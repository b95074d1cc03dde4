"""Streaming table updates that tolerate late-arriving data and job restarts."""
