"""Column expressions shared by the operators: clock, rink geometry and binning."""
