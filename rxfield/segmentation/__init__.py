"""Prescriber segmentation, used to identify high-potential, low-volume prescribers."""
