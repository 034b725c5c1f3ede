"""Models fitted to trip data: tariffs, durations, tips, demand and anomalies."""
