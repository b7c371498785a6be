"""Storage layer: persisted tables, the warehouse layout and scratch space."""
