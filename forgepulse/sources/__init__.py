"""Schemas, the archive reader, landed-response scans, schema conformance and sinks."""
