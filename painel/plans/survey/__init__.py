"""Household-survey and census plans: payload slices, Silver cells and Gold gaps."""
