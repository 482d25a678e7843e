"""Training-data operators over a table of documents: statistics, filters, joins and encoders."""
