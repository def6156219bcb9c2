"""Multi-step plans: planning and running loads, rebuilds and store maintenance."""
