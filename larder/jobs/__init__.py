"""Batch jobs. They use table handles for I/O, validate inputs first and record the run last."""
