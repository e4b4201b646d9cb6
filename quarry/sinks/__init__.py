"""Sinks: the only code that writes.  Outputs are folders of part files."""
