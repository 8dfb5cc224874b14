"""The seven standard sales reports and the sales summary."""
