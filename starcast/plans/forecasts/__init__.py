"""Jobs that combine the text model, tip sentiment and the random forest into rating forecasts."""
