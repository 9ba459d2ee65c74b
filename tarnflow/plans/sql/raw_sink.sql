${energy_delivery}
