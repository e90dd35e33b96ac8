"""Create the keyed tables, and append or merge staged rows into them."""
