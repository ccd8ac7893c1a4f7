"""Readers and writers: the typed purchase log, raw CSV deliveries, sinks."""
