"""Tissue screening: classify samples as malignant or benign from nine graded features."""
