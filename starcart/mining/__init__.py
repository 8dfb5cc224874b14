"""Data mining: market basket analysis and account identity resolution."""
