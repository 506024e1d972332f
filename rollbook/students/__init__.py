"""Jobs for the student tables. Inputs and outputs follow the source system's column names."""
