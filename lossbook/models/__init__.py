"""Actuarial models fitted to the entire book of business."""
