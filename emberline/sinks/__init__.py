"""Output sinks. A sink is any object that implements the ``write`` method of :class:`emberline.sinks.base.Sink`."""
