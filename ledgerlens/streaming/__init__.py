"""Structured Streaming jobs over the fact tables read as a stream of files."""
