"""Streaming jobs that update results incrementally, without reprocessing earlier rows."""
