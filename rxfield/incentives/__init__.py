"""Prescription crediting and incentive compensation for sales reps."""
