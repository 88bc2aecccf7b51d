"""Models trained on the ledger, used as challengers to the fixed rules and to help tune them."""
