"""Jobs that maintain vehicle and customer records and the data derived from them."""
