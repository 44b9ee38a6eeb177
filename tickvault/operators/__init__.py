"""``DataFrame -> DataFrame`` operators of the feed, the raw log and the archive."""
