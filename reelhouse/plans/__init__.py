"""Wiring of operators into the star, the warehouse build and runnable jobs."""
