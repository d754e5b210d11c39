"""Analytics on readings: charging sessions, load profiles, forecasts, phases and anomalies."""
