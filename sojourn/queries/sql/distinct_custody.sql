SELECT DISTINCT * FROM custody_history
