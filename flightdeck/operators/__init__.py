"""DataFrame operators: flattening, traffic, status, insights, quality, store maintenance."""
