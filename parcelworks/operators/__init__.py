"""Appraisal operators: DataFrame -> DataFrame functions grouped by stage."""
