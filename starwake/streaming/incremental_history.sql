SELECT * FROM $replay_history
