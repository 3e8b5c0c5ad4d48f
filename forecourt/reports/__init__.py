"""Reports over the model tables. Values are rounded once, in this layer, and ranks are returned as columns."""
