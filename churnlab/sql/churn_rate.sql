SELECT churn_rate FROM churn_rate -- uses chain
