"""``DataFrame -> DataFrame`` building blocks, one module per analytic area."""
