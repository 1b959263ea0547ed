"""Jobs that update the warehouse using the write-audit-publish pattern."""
