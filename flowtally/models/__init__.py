"""Models fitted on ledger data: risks, forecasts, segments, anomalies and implied prices."""
