"""Models trained on the records: classification, risk, cost, forecasting and record linkage."""
