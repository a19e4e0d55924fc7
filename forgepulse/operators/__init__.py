"""``DataFrame -> DataFrame`` operators over the archive tables."""
