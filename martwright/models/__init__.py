"""The eight models: four staging views, the joined order lines and three marts."""
