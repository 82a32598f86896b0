"""Domain-free frame operators: top-k with ties, numbering of long histories, joins on group keys."""
