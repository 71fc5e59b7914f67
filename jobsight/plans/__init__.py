"""Jobs that read the store, run operators and commit new store versions."""
