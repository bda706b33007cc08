"""Distributed models. Executors reduce rows to sufficient statistics; the driver collects only model-sized state."""
