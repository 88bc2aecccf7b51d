"""Reports and investigations over the ledger and the verdicts. Functions here take and return DataFrames."""
