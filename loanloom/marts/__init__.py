"""The star schema: staging views, borrower dimensions and the loan application fact table."""
