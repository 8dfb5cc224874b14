"""Dashboard analyses beyond the standard reports: revenue, customers, products and estimates."""
