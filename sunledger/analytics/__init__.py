"""Reports on archived readings: energy, time series, faults and sketches."""
