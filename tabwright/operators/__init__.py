"""Generic DataFrame operators: reports, preprocessing stages, models and model evaluation."""
